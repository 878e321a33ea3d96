"""Rating prediction models.

``fit`` trains on rows with a non-null user, item and rating, without deduplicating them.
``predict`` adds a ``prediction`` column to its input. Predictions are never clipped to the rating
scale, and are null when the model requires a user or item that was not seen in training.
"""
