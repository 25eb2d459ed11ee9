-- One order of all labels that agrees with every hazard's order of severity.
SELECT ['aucun', 'bas', 'probable', 'léger', 'modéré', 'fort', 'élevé', 'sévère', 'très fort', 'extrême']
    AS mildest_first
