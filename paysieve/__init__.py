"""Payment screening, alerting and fraud analytics on Apache Spark."""
