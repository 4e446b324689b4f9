"""Entity resolution for registrations, and industry classification from enterprise names."""
