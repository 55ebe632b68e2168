"""I/O for reading warehouse tables and for writing, transferring and reading delivery files."""
