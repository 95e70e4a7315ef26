"""DataFrame -> DataFrame operators over the listing layers."""
