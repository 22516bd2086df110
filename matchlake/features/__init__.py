"""Feature engineering: rolling team form, training sets and fixture features."""
