"""Generic DataFrame operators, keyed so that one job can process any number of regions, ZIP codes and sites."""
