"""Models trained with MLlib. Each scores all rows and reports an evaluation metric on held-out data."""
