"""The rules that teams apply in their spreadsheets, and how their results differ from the main jobs."""
