"""The jobs that have a DuckDB statement of their result."""

from painel import jobs
