"""Serving layer for the enterprise register: search, export, dashboard metrics and forecasts."""
