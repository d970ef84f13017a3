"""Training-data operators over a corpus of documents: deduplication, decontamination,
quality and language-model scoring, redaction, mixing, tokenising and sharding.

Every operator takes DataFrames and returns a DataFrame; ``salesmart.llm.runs`` applies
each to the stored tables with production parameters."""
