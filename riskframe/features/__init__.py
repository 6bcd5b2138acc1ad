"""Feature transformers that are fitted on one DataFrame and then applied to others."""
