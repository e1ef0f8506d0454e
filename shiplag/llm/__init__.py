"""Text corpus preprocessing for language model training.

Nothing else in shiplag imports this package. Unlike the rest of the project, it runs Python on the
executors and ships its own code to them.
"""
