"""DataFrame operators of the catalog: layers, summaries, profiles, models, similarity."""
