"""DataFrame operators of the event, feature, quality, split, metric and model steps."""
