"""Storage backends: files, a Spark catalog or a relational database."""
