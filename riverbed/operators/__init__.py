"""DataFrame -> DataFrame operators; each works on batch input and, where Spark allows, on streams."""
