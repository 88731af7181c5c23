"""DataFrame-to-DataFrame operators: the wide table, scorecards, revenue bands,
de-duplication, ordering, profiling, text preparation and topic models."""
