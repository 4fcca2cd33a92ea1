"""DataFrame-to-DataFrame operators: the cleaning and scoring steps and their building blocks."""
