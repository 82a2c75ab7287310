"""End-to-end jobs that profile, clean and validate data from an input folder and publish it to an output folder."""
