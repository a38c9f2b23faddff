"""Graph sinks: visualization formats, text, the Parquet store and a graph database."""
