"""Statistical and machine learning models. Spark aggregates the readings, so single-node solvers
only ever receive summaries of bounded size."""
