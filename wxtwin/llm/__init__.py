"""Text and embedding jobs that prepare training data for language models."""
