"""DataFrame transformations: cleaning, features, reports and betting statistics."""
