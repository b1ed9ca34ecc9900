"""The racing pipelines: loads, presentation tables, dominance reports and data checks."""
