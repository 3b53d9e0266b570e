"""Rankings, roll-ups and histories over the sales and purchasing records."""
