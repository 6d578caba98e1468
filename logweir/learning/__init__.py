"""Models trained on log data: baselines, classifiers, clusters and templates."""
