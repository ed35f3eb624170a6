"""Column expressions shared by the jobs: text cleanup, HTML entities,
cell splitting, Brazilian number parsing, file-name tags and labels."""
