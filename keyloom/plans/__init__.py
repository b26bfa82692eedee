"""End-to-end jobs: the two keyed loads, their incremental forms, and the
reports and audits run over the same inputs. Every job takes a SparkSession
and the folder holding the input tables, and returns a DataFrame."""
