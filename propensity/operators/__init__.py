"""DataFrame operators: cleaning, holdings, features, ordering, metrics, splits and defects."""
