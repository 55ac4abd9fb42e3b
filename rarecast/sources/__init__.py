"""Table schemas, readers, delimited-text round trips and stored artefacts."""
