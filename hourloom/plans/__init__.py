"""Jobs that read named tables from a data folder and run operators end to end."""
