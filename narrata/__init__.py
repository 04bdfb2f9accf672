"""narrata: coded survey tables to chat-format training data, dataset checks and balanced samples, on Spark."""
