"""Jobs that read and write lakehouse tables and audit every run."""
