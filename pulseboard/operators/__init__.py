"""DataFrame-to-DataFrame operators for product metrics, retention and alerting."""
