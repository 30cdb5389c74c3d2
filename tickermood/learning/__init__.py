"""Models learned from posts: classifiers, lexicons, themes, clusters and forecasts."""
