"""Read and validate extraction artifacts: API pages, files, manifests and checkpoints."""
