from tellerlake.cli import main

main()
