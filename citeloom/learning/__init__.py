"""Models trained on the stored papers: relevance, topics, expected citations and themes."""
