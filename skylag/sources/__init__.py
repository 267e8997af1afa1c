"""Reading tables and incoming files, registering them for SQL, and publishing results."""
