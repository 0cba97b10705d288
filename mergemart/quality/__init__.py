"""Data quality checks for landed, clean and warehouse data: validation rules, quality gates and audits."""
