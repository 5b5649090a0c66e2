"""triageflow: Spark jobs that turn long-form hospital quality-measure extracts
into validated curated tables, a star schema and an emergency-department
bottleneck mart.

Subpackages:

- ``functions``: column expressions (text cleaning, score and date parsing).
- ``operators``: reusable DataFrame operators (deterministic dedup, ranking,
  data-quality checks, statistics).
- ``sources``: table loading, CSV text parsing and writing, storage layers,
  catalog tables.
- ``plans``: the jobs and report queries built from the operators.
- ``streaming``: Structured Streaming versions of the incremental loads and
  delivery monitors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
