"""Models for idle risk, seat demand, usage profiles, tool recommendations and seat sharing."""
