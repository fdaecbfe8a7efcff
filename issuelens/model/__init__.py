"""Text features, the resolution-class classifier, its evaluation and scoring."""
