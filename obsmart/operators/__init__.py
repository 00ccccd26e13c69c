"""Generic DataFrame operators the weather jobs are composed of."""
