"""Network data: hand-written IP lists, geolocation, domain rules and proxy selector groups."""
