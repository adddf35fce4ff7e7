"""Models trained on headlines: categories, urgency, volume, topics and related words."""
