"""Text corpus preprocessing for language model training.

Nothing else in coldshelf imports this package. See `README.md` in this directory for its operators.
"""
