"""Source readers, the versioned table store and the awards sheet import."""
