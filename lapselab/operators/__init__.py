"""DataFrame operators of the renewal-churn jobs."""
