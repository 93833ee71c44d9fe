"""Training-corpus preparation: scoring, filtering, de-duplication, mixing and token output."""
