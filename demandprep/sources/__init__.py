"""I/O for raw inputs, file formats, received files and tables that support upserts."""
