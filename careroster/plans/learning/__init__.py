"""Machine learning models for tasks that fixed rules cannot express. Each logs its metrics."""
