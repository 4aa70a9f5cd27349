"""Machine learning models. Training saves a model to a new path, and scoring needs only that path to load it."""
