"""Jobs that publish feed files and item rows to the topic and load it into the table."""
