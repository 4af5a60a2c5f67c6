"""Customer data: replicas, dimensions, history and audits of the customer tables."""
