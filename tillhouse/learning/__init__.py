"""ML models built on the warehouse. Predictive models train on data before a cutoff date and are evaluated after it."""
