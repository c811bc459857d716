"""Read, edit, normalise and merge JSON documents stored in string columns."""
