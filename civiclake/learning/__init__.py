"""Models trained on event data and relevance labels."""
