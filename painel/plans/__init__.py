"""Load jobs that write tables: full, staged, incremental and resumed loads,
in-place consolidation, the serving copy, CSV export and validated writes."""
