"""Models trained on the socket log. Predictive models are evaluated on held-out data."""
