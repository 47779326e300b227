-- uses: offers
SELECT team_a, team_b, line, direction, probability FROM offers WHERE n = meetings
