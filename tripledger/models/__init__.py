"""Models trained on the booking history. Training and scoring both run on Spark."""
