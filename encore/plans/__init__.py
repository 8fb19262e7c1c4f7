"""The batch workspace and the composed jobs built on it."""
