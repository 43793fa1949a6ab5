"""Models trained on transfer history: durations, failure risk and error templates."""
