"""Models trained on the stored tables: sentiment, themes, trade areas and forecasts."""
