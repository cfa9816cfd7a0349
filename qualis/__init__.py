"""qualis: question-quality text classification and run-log analytics on Spark.

Every public function takes and returns Spark DataFrames (or builds them from a
folder of tables), so the whole pipeline stays inside Catalyst: scans prune
columns, tokenization runs as built-in expressions, counts use partial
aggregation, and models are ordinary tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
