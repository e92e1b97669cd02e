"""DataFrame -> DataFrame building blocks of the customer-value jobs."""
