"""Jobs: each function takes a session and the folder holding the tables,
runs one piece of the laboratory's data work and returns a DataFrame."""
